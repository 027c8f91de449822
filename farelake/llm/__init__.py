"""Preparing text corpora for training language models.

Each module holds one operator that takes a DataFrame and column names and returns a DataFrame:
:mod:`.tokens` counts word pieces, :mod:`.language` identifies languages, :mod:`.personal` finds
personal data, :mod:`.contamination` finds benchmark passages, :mod:`.chat` formats conversations,
:mod:`.shards` shuffles rows into shards, :mod:`.mixture` mixes sources to target weights,
:mod:`.vectors` links near-equal embeddings, :mod:`.quality` scores documents, :mod:`.simhash` links
near-equal texts, :mod:`.prefixes` finds what conversations share, :mod:`.packing` packs documents into
training sequences, and :mod:`.resampling` draws the documents most like a target. :mod:`.jobs` applies
them to the tables of a corpus folder.
"""
