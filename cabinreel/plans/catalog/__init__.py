"""Selection and evaluation of the in-flight movie catalog."""
