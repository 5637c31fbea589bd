-- uses: leak_summary
-- This holds unless an id that the audit matches on is empty text, which CSV turns into null.
FROM leak_summary
