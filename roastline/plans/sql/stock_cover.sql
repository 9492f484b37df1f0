-- Days that the last counted stock lasts at the sales of the 30 days before the count.
{order_facts},
counted AS (
    SELECT LocationID AS location_id, MenuItemID AS menu_item_id, SnapshotDate AS snapshot_date,
           OnHandQty AS on_hand_qty
    FROM inventory WHERE OnHandQty IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY LocationID, MenuItemID ORDER BY SnapshotDate DESC) = 1),
sold AS (
    SELECT c.location_id, c.menu_item_id, sum(abs(l.quantity)) AS units
    FROM counted c
    JOIN L l ON l.menu_item_id = c.menu_item_id
    JOIN F o ON o.order_id = l.order_id AND o.store_location_id = c.location_id
     AND o.order_date > c.snapshot_date - 30 AND o.order_date <= c.snapshot_date
    GROUP BY 1, 2)
SELECT c.location_id, c.menu_item_id, m.ItemName AS item_name, c.snapshot_date, c.on_hand_qty,
       CAST(coalesce(s.units, 0) AS DECIMAL(38,2)) AS units_sold,
       CAST(c.on_hand_qty AS DOUBLE) * 30 / CAST(nullif(s.units, 0) AS DOUBLE) AS days_of_cover
FROM counted c
LEFT JOIN sold s USING (location_id, menu_item_id)
LEFT JOIN menu m ON m.MenuItemID = c.menu_item_id
