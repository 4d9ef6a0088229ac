"""Analysis of TV airings and the website actions that followed them."""
