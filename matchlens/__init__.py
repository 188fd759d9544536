"""matchlens: PySpark jobs that compare team-game players with top-ladder baselines.

The package turns stored match documents into per-participant facts, builds
mean-and-quartile baselines of top-ladder and specialist play, profiles every
player the same way, and assembles a comparison report per player, all as
Spark DataFrame plans.

Layout:

* ``catalog``      -- field and metric catalogues every schema is generated from
* ``functions``    -- column expressions: derived metrics, rounding, text helpers
* ``sources``      -- readers and writers: tables, payloads, flat files, baselines
* ``operators``    -- DataFrame-to-DataFrame transformations
* ``plans``        -- jobs of ``(spark, tables_dir)`` that read tables and wire operators
* ``streaming``    -- the incremental match-landing job on Structured Streaming
"""

__version__ = "0.1.0"
