-- New price from the first matching tier.
SELECT * FROM ({{tiered_price_by_unit}}) t
