SELECT * EXCLUDE (day, device) FROM ${attributed_visits} WHERE day BETWEEN DATE '2018-03-22' AND DATE '2018-03-30'
