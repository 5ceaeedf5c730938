"""DataFrame -> DataFrame operators: staging, mart, KPIs, audits and reports."""
