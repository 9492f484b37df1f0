-- Order rows carrying a promotion.
SELECT OrderID AS order_id, PromoID AS promo_id FROM shop_orders WHERE PromoID IS NOT NULL
