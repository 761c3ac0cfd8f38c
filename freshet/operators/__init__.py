"""DataFrame transformations. They take no paths and handle all stations and issue dates at once."""
