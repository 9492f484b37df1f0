-- Staged settlement feed.
SELECT OrderID AS order_id, TxnRef AS transaction_ref, Method AS payment_method,
       Amount AS amount, Status AS payment_status FROM payments
