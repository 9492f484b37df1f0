"""Declared schemas of the raw feeds, in the feeds' own column names.

Every raw read uses one of these; nothing is inferred. Order dates and times are
read as text because staging parses them.
"""

from pyspark.sql import types as T

L, I, S, D, DT, TS = (T.LongType(), T.IntegerType(), T.StringType(), T.DoubleType(),
                      T.DateType(), T.TimestampNTZType())


def _struct(*fields):
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


SHOP_CUSTOMERS = _struct(("CustomerID", L), ("SegmentID", L), ("Name", S), ("Email", S),
                         ("JoinDate", DT), ("LoyaltyPoints", I))
SHOP_ORDERS = _struct(("OrderID", L), ("CustomerID", L), ("LocationID", L), ("PromoID", L),
                      ("OrderDate", S), ("OrderTime", S), ("PaymentType", S),
                      ("TotalAmount", D))
ORDER_LINES = _struct(("OrderID", L), ("OrderItemID", L), ("MenuItemID", L), ("Quantity", I),
                      ("PriceEach", D), ("LineTotal", D))
PAYMENTS = _struct(("OrderID", L), ("TxnRef", S), ("Method", S), ("Amount", D), ("Status", S))
EXPOSURE_LOG = _struct(("ExposureID", L), ("CustomerID", L), ("CampaignID", L), ("Channel", S),
                       ("ExposureAt", TS))
EXPERIMENT_ASSIGNMENTS = _struct(("CustomerID", L), ("CampaignID", L), ("Variant", S),
                                 ("AssignedAt", TS))
MENU = _struct(("MenuItemID", L), ("Category", S), ("ItemName", S), ("Price", D), ("Cost", D),
               ("Available", I))
CUSTOMER_SEGMENTS = _struct(("SegmentID", L), ("SegmentName", S))
STORE_LOCATIONS = _struct(("LocationID", L), ("Address", S), ("City", S), ("ManagerName", S))
PROMOTIONS = _struct(("PromoID", L), ("Description", S), ("DiscountRate", D), ("StartDate", DT),
                     ("EndDate", DT))
OFFER_CAMPAIGNS = _struct(("CampaignID", L), ("Name", S), ("TargetSegment", S), ("Channel", S),
                          ("DiscountRate", D), ("StartDate", DT), ("EndDate", DT),
                          ("MenuItemID", L))
EXTERNAL_FACTORS = _struct(("FactDate", DT), ("LocationID", L), ("Weather", S), ("HiTemp", I),
                           ("LoTemp", I), ("LocalEvent", S))
INVENTORY = _struct(("LocationID", L), ("MenuItemID", L), ("SnapshotDate", DT), ("OnHandQty", I))
MEMBER_SNAPSHOTS = _struct(("CustomerID", L), ("SnapshotDate", DT), ("DeliveredAt", TS), ("SegmentID", L),
                           ("EmailOptIn", T.BooleanType()))

RAW_SCHEMAS = {
    "shop_customers": SHOP_CUSTOMERS,
    "shop_orders": SHOP_ORDERS,
    "order_lines": ORDER_LINES,
    "payments": PAYMENTS,
    "exposure_log": EXPOSURE_LOG,
    "experiment_assignments": EXPERIMENT_ASSIGNMENTS,
    "menu": MENU,
    "customer_segments": CUSTOMER_SEGMENTS,
    "store_locations": STORE_LOCATIONS,
    "promotions": PROMOTIONS,
    "offer_campaigns": OFFER_CAMPAIGNS,
    "external_factors": EXTERNAL_FACTORS,
    "inventory": INVENTORY,
    "member_snapshots": MEMBER_SNAPSHOTS,
}
