-- Sellable stock rows of every day.
SELECT * FROM inventory_history WHERE status_cd IN ('D', 'F', 'P', 'Q', 'L') AND on_hand_qty > 0
