from speakerlake.cli import main

main()
