SELECT plan, monthly / total * 100 AS monthly, annual / total * 100 AS annual,
    other_billing_cycle / total * 100 AS other_billing_cycle
FROM (SELECT *, monthly + annual + other_billing_cycle AS total FROM pivot_zero_fill)
