"""phrasekit: labelled-phrase and embedding analytics on Apache Spark.

The library turns raw labelled posts into clean, near-deduplicated phrases,
parses and validates phrase vectors, reduces encoder output with PCA, clusters
vectors with cosine or squared-Euclidean k-means, scores clusterings and class
geometry, and compares class re-balancing methods under a random forest.

Every operator is a DataFrame-to-DataFrame function on stock Spark SQL and
Spark ML. Sub-packages:

* ``sources``   - declared-schema readers and writers of the project tables
* ``functions`` - column expressions (vector maths, text rules, seeded draws)
* ``operators`` - distributed operators (k-means, silhouettes, kNN, sampling)
* ``plans``     - complete jobs that read the tables and return a result
* ``streaming`` - Structured Streaming versions of the assignment and phrase jobs
"""

__version__ = "0.1.0"
