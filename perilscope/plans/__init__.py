"""The hazard jobs: feeds, storms, the daily rollup, quality reports and costs.

Functions named after a job take ``(spark, folder)``, read the input tables stored in
``folder`` and return the job's result as a DataFrame.  Tables a job stores go to a
fresh lake under the session's ``spark.checkpoint.dir``.
"""
