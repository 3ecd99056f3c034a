"""fieldgrade: find, classify and grade sensitive columns across a data estate with Spark.

The package is a set of DataFrame-in, DataFrame-out operators:

* ``sources``   read inventories, catalogs and warehouse cells, write reports;
* ``functions`` reusable column expressions (flags, lists, identifiers, levels);
* ``operators`` profiling, format detection, features, the naive Bayes model,
  catalog boosts, risk rules, grading, advice, evaluation and generated data;
* ``plans``     end-to-end jobs that chain the operators over a data folder;
* ``streaming`` Structured Streaming versions of the incremental jobs.
"""

__version__ = "0.1.0"
