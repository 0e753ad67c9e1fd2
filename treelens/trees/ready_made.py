"""A predefined helpfulness tree for scoring when no trained model exists yet."""

# Maps the path of each of the predefined tree's 16 leaves to its label.
PREDEFINED_LEAVES = {
    "/verified_purchase=true/star_rating=low/review_length=short/vine=true": "unknown",
    "/verified_purchase=true/star_rating=low/review_length=short/vine=false": "Not Helpful",
    "/verified_purchase=true/star_rating=low/review_length=long/vine=true": "unknown",
    "/verified_purchase=true/star_rating=low/review_length=long/vine=false": "Helpful",
    "/verified_purchase=true/star_rating=high/review_length=short/vine=true": "unknown",
    "/verified_purchase=true/star_rating=high/review_length=short/vine=false": "Not Helpful",
    "/verified_purchase=true/star_rating=high/review_length=long/vine=true": "Helpful",
    "/verified_purchase=true/star_rating=high/review_length=long/vine=false": "Not Helpful",
    "/verified_purchase=false/review_length=short/star_rating=low/vine=true": "Helpful",
    "/verified_purchase=false/review_length=short/star_rating=low/vine=false": "Not Helpful",
    "/verified_purchase=false/review_length=short/star_rating=high/vine=true": "Not Helpful",
    "/verified_purchase=false/review_length=short/star_rating=high/vine=false": "Not Helpful",
    "/verified_purchase=false/review_length=long/vine=true/star_rating=low": "Helpful",
    "/verified_purchase=false/review_length=long/vine=true/star_rating=high": "Helpful",
    "/verified_purchase=false/review_length=long/vine=false/star_rating=low": "Helpful",
    "/verified_purchase=false/review_length=long/vine=false/star_rating=high": "Helpful",
}
