"""Report tables for the published charts, and the refresh job that writes them."""
