"""Declared column types of the platform's tables.

Reading with a declared schema pins every type, so a file whose columns drift
fails the read instead of being silently re-typed.
"""

CHAPTER_VIEWS = "user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP"
VIEW_ARRIVALS = ("arrival_id BIGINT, user_id BIGINT, chapter_id INT, viewed_at TIMESTAMP, "
                 "received_at TIMESTAMP")
CHAPTERS = "chapter_id INT, course_id INT"
COURSE_TITLES = "course_id INT, title STRING"
VIEW_RECORDS = ("key BINARY, value BINARY, topic STRING, partition INT, offset BIGINT, "
                "timestamp TIMESTAMP, timestampType INT")
LOG_LINES = "line_id BIGINT, source_file STRING, line STRING, received_at TIMESTAMP"
EXAM_RESULTS = ("student_id STRING, exam_center_id STRING, subject STRING, year STRING, "
                "quarter STRING, score STRING, grade STRING")
SUBTITLE_LINES = "line_id BIGINT, course_id INT, line_no INT, text STRING"
BORING_WORDS = "word STRING"
SUBSCRIBERS = ("subscriber_id BIGINT, observation_date DATE, payment_method_type STRING, "
               "country STRING, rebill_period_in_months INT, first_sub INT, age INT, "
               "all_time_views INT, last_month_views INT, next_month_views INT, "
               "is_cancelled BOOLEAN")
FREE_TRIALS = ("trial_id BIGINT, country STRING, rebill_period INT, payments_made INT, "
               "chapter_access_count INT, seconds_watched INT")
HOUSES = ("id BIGINT, date STRING, price DOUBLE, bedrooms INT, bathrooms DOUBLE, "
          "sqft_living INT, sqft_lot INT, floors DOUBLE, waterfront INT, view INT, "
          "condition INT, grade INT, sqft_above INT, sqft_basement INT, yr_built INT, "
          "yr_renovated INT, zipcode INT, lat DOUBLE, long DOUBLE, sqft_living15 INT, "
          "sqft_lot15 INT")
GYM_COMPETITORS = ("competitor_id BIGINT, gender STRING, age INT, height INT, weight INT, "
                   "no_of_reps INT")

TABLES = {
    "chapter_views": CHAPTER_VIEWS,
    "view_arrivals": VIEW_ARRIVALS,
    "chapters": CHAPTERS,
    "course_titles": COURSE_TITLES,
    "view_records": VIEW_RECORDS,
    "log_lines": LOG_LINES,
    "exam_results": EXAM_RESULTS,
    "subtitle_lines": SUBTITLE_LINES,
    "boring_words": BORING_WORDS,
    "subscribers": SUBSCRIBERS,
    "free_trials": FREE_TRIALS,
    "houses": HOUSES,
    "gym_competitors": GYM_COMPETITORS,
}
