"""A six-record dump, made up for the tests, with hand-derived expected tables."""

GOLDEN_DUMP = """# synthetic product dump
Total items: 6

Id:   0
ASIN: A000000000
  discontinued product

Id:   1
ASIN: A000000001
  title: Rivers: A "Field" Guide, Vol. 1
  group: Book
  salesrank: 120
  similar: 3  A000000000  A000000002  Z999999999
  categories: 2
   |Books[10]|Nature[11]|Rivers[12]
   |Books[10]|Travel[13]
  reviews: total: 3  downloaded: 2  avg rating: 4.5
    2001-7-8  cutomer: C1  rating: 5  votes:  10  helpful:   9
    2003-12-14  cutomer:  C2  rating: 4  votes:   0  helpful:   0

Id:   2
ASIN: A000000002
  title: Canções
  group: Music: Live
  salesrank: -1
  similar: 3  A000000001  A000000001  A000000002
  categories: 1
   |[20]|Broken[x]|Ana [live][21]
  reviews: total: 2  downloaded: 2  avg rating: 3
    2004-2-29  cutomer: C1  rating: 3  votes:   1  helpful:   1
    2004-2-29  cutomer: C1  rating: 3  votes:   1  helpful:   1

Id:   3
ASIN: A000000003
  title:
  group: Book
  salesrank: 7
  similar: 0
  categories: 1
   |Books[10]|Nature[11]
  reviews: total: 0  downloaded: 0  avg rating: 0

Id:   4
ASIN: A000000004
  title: A helpful cutomer handbook
  group: DVD
  salesrank: 55
  similar: 1  A000000005
  categories: 0
  reviews: total: 1  downloaded: 1  avg rating: 2
    2005-1-1  cutomer: C3  rating: 2  votes:   4  helpful:   0

Id:   5
ASIN: A000000005
  discontinued product
"""

PRODUCTS = [
    (0, "A000000000", None, None, None, None, None),
    (1, "A000000001", 'Rivers: A "Field" Guide, Vol. 1', "Book", 3, 120, 4.5),
    (2, "A000000002", "Canções", "Music", 2, -1, 3.0),
    (3, "A000000003", None, "Book", 0, 7, 0.0),
    (4, "A000000004", "A helpful cutomer handbook", "DVD", 1, 55, 2.0),
    (5, "A000000005", None, None, None, None, None),
]

CATEGORIES_CHILD = [(10, "Books", 11), (11, "Nature", 12), (12, "Rivers", None), (13, "Travel", None),
                    (20, None, 21), (21, "Ana", None)]
CATEGORIES_PARENT = [(10, "Books", None), (11, "Nature", 10), (12, "Rivers", 11), (13, "Travel", 10),
                     (20, None, None), (21, "Ana", 20)]

REVIEWS = [
    (1, 1, "2001-07-08", "C1", 5, 10, 9),
    (2, 1, "2003-12-14", "C2", 4, 0, 0),
    (3, 2, "2004-02-29", "C1", 3, 1, 1),
    (4, 2, "2004-02-29", "C1", 3, 1, 1),
    (5, 4, "2005-01-01", "C3", 2, 4, 0),
]

PRODUCT_CATEGORIES = [(1, 10), (1, 11), (1, 12), (1, 13), (2, 20), (2, 21), (3, 10), (3, 11)]
SIMILAR_SEEN = [(1, "A000000000"), (2, "A000000001"), (2, "A000000002")]
SIMILAR_CATALOG = SIMILAR_SEEN + [(1, "A000000002"), (4, "A000000005")]
VIEW_COUNTS = {0: (0, 0, 0), 1: (2, 1, 4), 2: (2, 2, 2), 3: (0, 0, 2), 4: (1, 0, 0), 5: (0, 0, 0)}
