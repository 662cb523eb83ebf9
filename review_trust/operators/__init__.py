"""DataFrame-to-DataFrame transformations. Operators never read sources or write to sinks."""
