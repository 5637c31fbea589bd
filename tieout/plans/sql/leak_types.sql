FROM (
    VALUES
        ('commission_overpayment', 'potentially_recoverable_cash'),
        ('under_billing', 'potentially_recoverable_cash'),
        ('duplicate_revenue', 'overstated_revenue'),
        ('silent_churn', 'overstated_revenue'),
        ('attribution_gap', 'revenue_at_risk'),
        ('stalled_deal', 'revenue_at_risk')
) AS catalog (leak_type, impact_class)
