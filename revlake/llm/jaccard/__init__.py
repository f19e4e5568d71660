"""Exact self-join of documents on the Jaccard similarity of their word n-grams.

Uses prefix filtering under multiple global orderings (Rong et al., "Efficient and Scalable Processing of String
Similarity Join", 2013). `sets` converts documents to distinct ordered token sets, `filters` finds matching pairs, and
`join` co-locates candidate sets and returns the groups.
"""
