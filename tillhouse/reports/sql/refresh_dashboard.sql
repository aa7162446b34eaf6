WITH model AS MATERIALIZED ({{model_rows}})
{{dashboard_marks}}
