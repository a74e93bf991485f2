"""The jobs: each module holds pure DataFrame transformations and ``*_job(spark, folder)`` entry points."""
