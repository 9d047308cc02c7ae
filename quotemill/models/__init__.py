"""The business models: intermediate views, the fundamentals history and the five marts."""
