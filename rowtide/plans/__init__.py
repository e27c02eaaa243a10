"""Entry points that run each job and report against a directory of the shop's tables.

A plan is a function that takes ``(spark, data_dir)`` and returns a DataFrame; see
:class:`rowtide.plans.shop.ShopData` for the directory layout. Plans never modify that directory.
Job output is written to the shared checkpoint directory and kept until the application ends.

The ``sql`` directory contains plain SQL reference queries for the plans' results.
"""
