SELECT * FROM ${google_adgroup_rows} WHERE day = loaded_at::DATE - 1
