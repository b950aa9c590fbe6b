WITH pairs AS (
    SELECT o.CustomerID,
           o.FirstName AS o1, n.FirstName AS n1, o.LastName AS o2, n.LastName AS n2,
           strftime(o.DOB, '%Y-%m-%d') AS o3, strftime(n.DOB, '%Y-%m-%d') AS n3,
           o.Email AS o4, n.Email AS n4, o.Phone AS o5, n.Phone AS n5, o.AddressLine1 AS o6, n.AddressLine1 AS n6,
           o.City AS o7, n.City AS n7, o.State AS o8, n.State AS n8, o.PostalCode AS o9, n.PostalCode AS n9,
           o.Country AS o10, n.Country AS n10,
           strftime(o.CreatedDate, '%Y-%m-%d %H:%M:%S.%f') AS o11, strftime(n.CreatedDate, '%Y-%m-%d %H:%M:%S.%f') AS n11
    FROM warehouse_customer o JOIN latest_customers n ON n.CustomerID = o.CustomerID
)
SELECT CustomerID, attribute, old_value, new_value FROM (
    SELECT CustomerID, 'FirstName' AS attribute, o1 AS old_value, n1 AS new_value FROM pairs WHERE o1 IS DISTINCT FROM n1
    UNION ALL SELECT CustomerID, 'LastName', o2, n2 FROM pairs WHERE o2 IS DISTINCT FROM n2
    UNION ALL SELECT CustomerID, 'DOB', o3, n3 FROM pairs WHERE o3 IS DISTINCT FROM n3
    UNION ALL SELECT CustomerID, 'Email', o4, n4 FROM pairs WHERE o4 IS DISTINCT FROM n4
    UNION ALL SELECT CustomerID, 'Phone', o5, n5 FROM pairs WHERE o5 IS DISTINCT FROM n5
    UNION ALL SELECT CustomerID, 'AddressLine1', o6, n6 FROM pairs WHERE o6 IS DISTINCT FROM n6
    UNION ALL SELECT CustomerID, 'City', o7, n7 FROM pairs WHERE o7 IS DISTINCT FROM n7
    UNION ALL SELECT CustomerID, 'State', o8, n8 FROM pairs WHERE o8 IS DISTINCT FROM n8
    UNION ALL SELECT CustomerID, 'PostalCode', o9, n9 FROM pairs WHERE o9 IS DISTINCT FROM n9
    UNION ALL SELECT CustomerID, 'Country', o10, n10 FROM pairs WHERE o10 IS DISTINCT FROM n10
    UNION ALL SELECT CustomerID, 'CreatedDate', o11, n11 FROM pairs WHERE o11 IS DISTINCT FROM n11
)
