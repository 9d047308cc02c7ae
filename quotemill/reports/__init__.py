"""Dashboard views for research, risk and leadership, built on published or lazily evaluated marts."""
