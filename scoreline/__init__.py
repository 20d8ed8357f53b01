"""scoreline: Spark jobs for tables that hold one numeric score per case.

Model runs score cases, teams upload score files of the form ``case_id,score``,
and outcomes are observed later.  The package turns those raw tables into
current scores, audits, evaluations, leaderboards and exports, all expressed
with the DataFrame API so that Catalyst plans and Spark distributes the work.

Layout:

* ``sources``   -- table loading and the strict reader for score CSV files
* ``sinks``     -- the ordered CSV writer and a versioned table folder
* ``functions`` -- column expressions (score validity, score-file line rules)
* ``operators`` -- DataFrame -> DataFrame building blocks
* ``plans``     -- one function per named query, taking (spark, folder)
* ``streaming`` -- Structured Streaming jobs over arriving rows and files
"""

__version__ = "0.1.0"
