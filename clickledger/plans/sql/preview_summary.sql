SELECT * FROM ${summary_v2}
