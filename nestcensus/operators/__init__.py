"""DataFrame-to-DataFrame operators of the archive job and its reports."""
