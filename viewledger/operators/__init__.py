"""DataFrame-to-DataFrame transformations that do not load or modify tables.

Most are lazy. Those that reuse an intermediate result compute and checkpoint it eagerly, so
the input is still scanned only once.
"""
