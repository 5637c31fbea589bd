SELECT
    account_id,
    country,
    translate(
        regexp_replace(account_name, '[^A-Za-z0-9\x{80}-\x{10FFFF}]', '', 'g'),
        'ABCDEFGHIJKLMNOPQRSTUVWXYZ',
        'abcdefghijklmnopqrstuvwxyz'
    ) AS name_key
FROM accounts
