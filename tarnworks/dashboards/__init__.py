"""Dashboard queries for charts, filters, drill-downs, forecasts and customer segments."""
