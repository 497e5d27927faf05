"""Training-data preparation for language models: fingerprints, language, quality, licences,
packing, toxicity, token counts, near duplicates, mixing, web archives, ranked search, language-model
scores and spelling variants.

Operators take and return DataFrames. Those that run Python do so in Arrow batches inside
Spark tasks; ``workers.importable`` lets the workers of a local session import this package.
"""
