"""glimmer: review analytics on Spark.

Loads beauty-shop product and review data, labels every review with a
product category, an aspect (Quality, Packaging or Packing) and a lexicon
sentiment, and reports what each group of reviews talks about: counts,
TF-IDF terms, word frequencies and LDA topics.

Every operator is a DataFrame -> DataFrame or Column -> Column function
built from Spark SQL expressions, so Catalyst plans the whole job and the
work stays in the JVM.  Sub-packages:

- ``sources``   readers and writers (JSON Lines, JSON arrays, shards, CSV)
- ``functions`` column expressions for text cleaning, tokens and JSON typing
- ``operators`` relational building blocks: preparation, classification,
  sentiment, aggregates, term reports, topic models, data-quality profiles
- ``plans``     the composed jobs, each a function of (spark, table_root)
- ``streaming`` Structured Streaming versions of the labelling jobs
"""

__version__ = "0.2.0"
