"""caselens: a Spark-native engine for classifying one-document-per-line text corpora.

The package turns raw corpus lines into documents and word tokens, builds a
frequency-ranked dictionary, derives word-presence features, fits an
L2-regularised logistic regression by distributed full-batch gradient descent,
saves and reloads models, and reports classification quality. Every operator is
a function from DataFrames to DataFrames, so Catalyst plans each job as a whole.

Layout:

* ``functions``  column expressions (parsing, tokenising, stable logistic maths)
* ``sources``    readers and writers for corpora, saved reports, models, histories
* ``operators``  dictionary, features, scoring, training, metrics, corpus profiling
* ``plans``      whole jobs and the table-driven query catalogue
* ``streaming``  Structured Streaming jobs over a feed of corpus lines
"""

__version__ = "0.1.0"
