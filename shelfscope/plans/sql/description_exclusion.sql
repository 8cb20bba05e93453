-- Units whose lower-cased description does not match .*ped.* as a whole.
SELECT * FROM unit_inventory WHERE NOT regexp_full_match(lower(item_desc), '.*ped.*')
