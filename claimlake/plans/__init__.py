"""Multi-step jobs that write to a warehouse: loads, updates, summaries and exports.

Functions that take ``(spark, folder, target=None)`` run a job on the tables in a data folder,
without modifying them, and return the job's output. Without a ``target`` they act as dry runs,
writing to a scratch warehouse that exists for the lifetime of the application.
"""
