"""DataFrame-to-DataFrame operators: decoding, conforming, Silver models, checks and changes."""
