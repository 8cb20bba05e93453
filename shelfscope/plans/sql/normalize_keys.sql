-- Every manager special with zero-padded keys (longer values unchanged).
SELECT special_id,
  CASE WHEN length(division_number) >= 3 THEN division_number ELSE lpad(division_number, 3, '0') END AS division_number,
  CASE WHEN length(item_number) >= 5 THEN item_number ELSE lpad(item_number, 5, '0') END AS item_number,
  CASE WHEN length(plus_4_number) >= 4 THEN plus_4_number ELSE lpad(plus_4_number, 4, '0') END AS plus_4_number,
  item_uid, approval_flag, year_nbr, markdown_amt, created_ts
FROM manager_specials
