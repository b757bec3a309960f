"""Reports and jobs: each builds one logical plan over the warehouse tables.

Every report has a parameterised builder taking a ``Warehouse`` and a job
function ``(spark, location)`` that opens the warehouse at ``location`` and
runs the report with its scheduled defaults.
"""
