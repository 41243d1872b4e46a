"""Preparing text for language-model training, as Spark jobs.

Each module holds one operator and the job that runs it over the stored
tables:

* ``quality``          co-trained classifiers over text and page metadata.
* ``language``         language identification from several kinds of evidence.
* ``url_filter``       URL rules and learned path templates per host.
* ``pieces``           exact SentencePiece encoding and decoding.
* ``token_files``      flat token files and document lengths scanned from them.
* ``decontamination``  benchmark passages found through a positional index.
* ``vector_graph``     nearest neighbours through pruned proximity graphs.
* ``near_duplicates``  near-copies through order-preserving MinHash.
* ``transcripts``      speaker roles recovered from plain chat transcripts.
* ``line_dedup``       repeated passages deleted from later documents.
* ``spelling``         words one code point apart, grouped under their usual form.
* ``byte_pairs``       exact byte-level BPE encoding and decoding.
* ``fill_middle``      texts rearranged for learning to fill gaps.

Operators read only the columns they name, so further columns of a table,
whatever they are called, never get in the way.
"""
