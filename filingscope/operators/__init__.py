"""DataFrame-to-DataFrame transformations.  They do no I/O and never collect rows."""
