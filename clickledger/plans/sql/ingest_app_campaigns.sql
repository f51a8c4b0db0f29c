SELECT * FROM ${app_campaign_rows} WHERE day BETWEEN DATE '2017-11-01' AND DATE '2018-01-21'
