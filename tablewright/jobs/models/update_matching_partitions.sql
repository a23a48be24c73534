SELECT * REPLACE (
    IF(l_linestatus = 'O' AND l_shipdate < TIMESTAMP '1995-04-01', 'F', l_linestatus) AS l_linestatus,
    IF(year(l_shipdate) = 1998 AND month(l_shipdate) = 12, TIMESTAMP '1999-01-01', l_shipdate)
        AS l_shipdate,
    coalesce(l_returnflag, 'N') AS l_returnflag)
FROM lineitem
