SELECT max(sale_date) - 55 AS cutoff FROM demand_panel
