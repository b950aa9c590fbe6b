WITH d AS (SELECT DISTINCT * FROM staged_customers),
     newest AS (SELECT CustomerID, max(CreatedDate) AS newest FROM d GROUP BY CustomerID),
     tied AS (
         SELECT d.* FROM d JOIN newest n ON n.CustomerID = d.CustomerID
         WHERE d.CreatedDate IS NOT DISTINCT FROM n.newest)
SELECT t.CustomerID, max(t.CreatedDate) AS CreatedDate, CAST(count(*) AS BIGINT) AS version_count,
       max(w.City) AS winning_city
FROM tied t JOIN latest_customers w ON w.CustomerID = t.CustomerID
GROUP BY t.CustomerID HAVING count(*) >= 2
