"""Operators for preparing text corpora for language-model training.

quality      positive-unlabelled quality classifier
rules        quality rules run as a short-circuit cascade
line_dedup   repeated multi-line chunks removed across documents
lattice      subword-lattice likelihood of whole texts
mixing       Poisson replication of documents towards source weights
language     language identification from character n-grams
packing      best-fit packing under source and duplicate conflicts
topk         exact inner-product top-k search with cover trees
jaccard      set-similarity join on word shingles
span_dedup   repeated runs of sentences removed across documents
chat         conversations as training text, with placeholders for media
repair       structure of conversations mended with the fewest edits
periodic     stretches of text that repeat with a fixed period
jobs         the operators applied to landed tables

Nothing outside this subpackage imports it.
"""
