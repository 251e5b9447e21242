"""DataFrame transformations that tolerate data skew, even when one key holds most of the rows."""
