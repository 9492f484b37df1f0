-- Raw orders with a negative total.
SELECT OrderID AS order_id, CustomerID AS customer_id, CAST(TotalAmount AS DECIMAL(18,2)) AS total_amount
FROM shop_orders WHERE CAST(TotalAmount AS DECIMAL(18,2)) < 0
