"""Trip sources: the raw schema, conforming files to it, and loading them."""
