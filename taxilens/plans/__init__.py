"""One DataFrame function per trip question, built from operators."""
