WITH latest AS (
    SELECT CustomerID, SnapshotDate, SegmentID, EmailOptIn
    FROM member_snapshots
    QUALIFY row_number() OVER (PARTITION BY CustomerID, SnapshotDate ORDER BY DeliveredAt DESC) = 1
), changes AS (
    SELECT *
    FROM latest
    WINDOW w AS (PARTITION BY CustomerID ORDER BY SnapshotDate)
    QUALIFY row_number() OVER w = 1
        OR SegmentID IS DISTINCT FROM lag(SegmentID) OVER w
        OR EmailOptIn IS DISTINCT FROM lag(EmailOptIn) OVER w
)
SELECT CustomerID AS customer_id, SegmentID AS segment_id, EmailOptIn AS email_opt_in, SnapshotDate AS valid_from,
       lead(SnapshotDate) OVER (PARTITION BY CustomerID ORDER BY SnapshotDate) AS valid_to
FROM changes
