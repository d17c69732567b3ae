"""tillhouse: a retail sales warehouse built as Spark DataFrame jobs.

The package stages the shop's operational tables and payment files, cleans
mixed-format text, loads star and OLAP models with stable surrogate keys,
merges payment corrections, checks data quality and answers sales questions.

Layout:

* ``sources``   - reading the store tables, RAW text staging, CSV files and table writes.
* ``functions`` - column expressions: parsers, labels, calendar keys, price tiers.
* ``operators`` - table operators: surrogate keys, ranks, merges, schema alignment.
* ``plans``     - the jobs themselves: model loads, analytics, quality checks, payments.
* ``streaming`` - the payment-file stream.
"""

__version__ = "0.1.0"
