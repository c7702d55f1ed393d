"""Accounts-payable item ledger from many ERP sources, as PySpark DataFrame jobs.

See the README for the jobs; ``apledger.plans`` holds them, ``apledger.operators``
the DataFrame operators they are built from.
"""
