"""Incremental and streaming maintenance of the staging and mart tables and of KPI results."""
