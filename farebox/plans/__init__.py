"""Jobs over the trip tables, feeds and API records.

Each module holds DataFrame-to-DataFrame transforms plus ``run_*`` functions
that take ``(spark, base_dir)``, read the tables they need from ``base_dir``
and return the job's result.
"""
