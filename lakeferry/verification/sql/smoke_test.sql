-- The summary that the trial writes.
SELECT l_returnflag, l_linestatus, count(*) AS line_count, sum(l_quantity) AS quantity, sum(l_extendedprice) AS price,
       max(l_shipdate) AS last_shipped
FROM lineitem GROUP BY ALL
