-- Menu categories outside the accepted list.
SELECT Category AS value, count(*) AS n_records FROM menu
WHERE Category IS NOT NULL AND Category NOT IN ('Bakery', 'Coffee', 'Food', 'Tea', 'Chocolate', 'Cold') GROUP BY 1
