-- Our price minus the new price per unit and decision.
SELECT *, Current_Price_amt - price_after_rules AS loss_value FROM (SELECT DISTINCT snc_uid_cd, Current_Price_amt, price_after_rules FROM ({{price_decisions}}) d) u
