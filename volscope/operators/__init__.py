"""DataFrame-to-DataFrame operators: bars, returns, risk, verdicts, bands,
reports, requests, watchlists, the trade feed and models."""
