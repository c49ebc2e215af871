"""Text corpus preprocessing for language model training.

=================  ==============================================================================
``style_tree``     main content extraction from web pages using per-site style trees
``language``       hierarchical language identification (family, then language)
``toxicity``       toxicity scoring of text normalised by ``deobfuscation``
``secret_scan``    pattern- and entropy-based credential detection
``exact_dedup``    exact deduplication using stateful streaming
``simhash``        near-duplicate detection using a trie join on fingerprints
``neighbours``     nearest-neighbour search using random-projection forests
``piece_model``    SentencePiece encoding and decoding
``packing``        packing into fixed-length training sequences using best-two-fit
``token_store``    entropy-coded file storage for token ids
=================  ==============================================================================

``jobs`` runs each of these on a data directory. Nothing else in the library imports this package.
"""
