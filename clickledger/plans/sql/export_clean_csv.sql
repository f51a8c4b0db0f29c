SELECT * FROM ${load_adgroup_facts}
