"""Operators for preparing text corpora: filters, deduplication, scoring and mixing.

Every operator takes DataFrames and column names; ``feedlens.llm.jobs`` applies
them to a folder of tables. Nothing else in the library imports this package.

* ``toxicity``        two compression dictionaries, one per class
* ``secrets``         credential patterns and a conditional random field
* ``language_model``  recurrent language model with corpus-wide word counts
* ``repeats``         repeated byte strings found by suffix sorting
* ``url_rules``       allow and block rules in a trie over hosts and paths
* ``near_duplicates`` min-max hashing, verified links and their components
* ``line_chunks``     repeated multi-line passages
* ``mixing``          sources mixed to target weights by hash thresholds
* ``fingerprints``    additive fingerprints of documents
* ``contamination``   benchmark passages in documents
* ``manifest``        Merkle tree over a table, with a proof for every row
* ``language_id``     mixture of languages of each document
* ``ranked_search``   the best documents for each of many queries
"""
