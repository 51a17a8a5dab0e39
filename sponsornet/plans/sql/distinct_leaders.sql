WITH named AS (SELECT customerid FROM leader_report)
SELECT DISTINCT CAST(customerid AS BIGINT) AS leader_id FROM named WHERE customerid IS NOT NULL
